"""Rule-based track recommendations and the jobs that serve and evaluate them."""
