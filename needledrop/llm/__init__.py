"""Text corpus preparation for LLM training: filtering, deduplication, mixing and tokenization."""

from needledrop.plans.tasks import pickle_modules_by_value

pickle_modules_by_value(__name__)
