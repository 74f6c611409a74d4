"""Operators for preparing language-model training text: filtering, de-duplication,
decontamination, scoring, token counts and packing."""
