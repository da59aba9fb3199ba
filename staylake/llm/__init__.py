"""Operators that prepare a text corpus for training language models.

Each operator reads only the columns listed in its docstring, so other columns may have any name.
Null text is treated as empty, and invalid UTF-8 bytes as the Unicode replacement character.
"""
