"""Operators that turn a raw text corpus into training data for language models.

Nothing else in riskscope depends on this package. See the package's ``README.md`` for usage.
"""
