"""Operators for preparing training text: filtering, deduplication, labelling, mixing and tokenising."""
