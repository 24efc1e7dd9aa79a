"""Operators for preparing language-model training text: tokenizing, quality
and toxicity scoring, near-duplicate detection, archives, token files, chat
formatting and source mixing. Nothing outside this subpackage imports it."""
