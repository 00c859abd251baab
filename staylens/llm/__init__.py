"""Operators that prepare LLM training data from a web corpus. The rest of the library does not depend on them."""
