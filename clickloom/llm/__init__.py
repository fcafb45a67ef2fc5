"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column,
unless other column names are given. The following rules apply in addition to each operator's
docstring:

* A *word* is a sequence of characters other than space and ASCII control characters 9 to 13.
* Texts are never truncated. A task holds a few megabytes of text at a time, or a single text if it
  is larger than that.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect the result, regardless of their names. Operators that add columns
  overwrite existing columns of the same name.

Nothing else in the library imports this package.
"""
