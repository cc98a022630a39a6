"""Operators that turn a corpus of documents into training data for language models.

Scoring and filtering: `toxicity` and `lm_scoring`.
Deduplication: `line_dedup`, `minhash_dedup`, `suffix_dedup` and `embedding_dedup`.
Search: `neighbours` and `spelling_variants`.
Augmentation: `fill_in_middle`.
Tokenization and packing: `sentence_pieces`, `token_counts`, `token_files` and `packing`.

`queries` applies each operator to a directory of tables. Nothing else in the library imports this
package, so its extra dependencies are optional.
"""
