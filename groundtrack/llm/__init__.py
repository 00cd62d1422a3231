"""Operators that prepare text corpora for training language models.

Words are maximal runs of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""
