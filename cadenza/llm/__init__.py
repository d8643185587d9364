"""Operators that prepare text, vectors and pages for training language models."""

from cadenza.functions.shipping import ship_by_value

ship_by_value(__name__)
