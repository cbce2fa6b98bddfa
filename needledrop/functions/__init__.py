"""Column expressions and small per-row helpers: payload decoding, scores, prices, timestamps."""
