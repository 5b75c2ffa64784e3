"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Unless documented otherwise, each operator preserves all input rows, including duplicates, and all input columns. An
output column overwrites an input column of the same name, and an empty input produces an empty result.
"""
