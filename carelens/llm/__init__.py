"""Operators that turn crawled text into training data for language models.

Each module holds one operator; ``queries`` applies them to whole tables. Nothing else in
the package imports this subpackage.
"""
