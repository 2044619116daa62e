"""Generic relational operators: range join, latest-per-key, ids, rules."""
