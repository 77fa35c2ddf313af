"""Operators for preparing language-model training data: tokenizing, mixing, filtering and de-duplicating documents."""
