"""Models that predict whether an account belongs to a person."""
