"""Preparing text for language-model training: cleaning, de-duplicating, mixing and laying out documents.

Nothing else in the library imports this package.
"""
