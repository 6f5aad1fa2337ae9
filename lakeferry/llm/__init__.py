"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

A corpus is a DataFrame with a long `doc_id` and a string `text`. Operators that compute document metrics read
only the columns they specify, and those that transform documents pass all other columns through, so extra
columns cannot collide with intermediate ones. Empty input produces an empty result.
"""
