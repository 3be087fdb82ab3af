"""Operators that turn a text corpus into language-model training data. The rest of the library does not need them."""
