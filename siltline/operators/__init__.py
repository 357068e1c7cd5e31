"""Dataset-agnostic DataFrame operators. Keys, orderings and rules are passed as arguments."""
