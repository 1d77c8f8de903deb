"""Text corpus preprocessing for language model training. Nothing else in the library imports this package.

=====================  =======================================================================
``quality_rules``      rule thresholds with a provable per-stratum bound on false rejections
``neighbour_votes``    quality scoring from the nearest labelled neighbours in a latent space
``cross_entropy``      cross-entropy difference between target and corpus language models
``url_filter``         allow and block rules, propagated to redirect and canonical aliases
``jaccard_join``       near-duplicate clustering using a grouped prefix join on word shingles
``pivot_search``       exact maximum inner product search, pruned with a pivot distance table
``mixing``             upsampling or downsampling of sources to target weights
``packing``            packing of tokens into fixed-capacity sequences with little padding
``token_files``        token ids in seekable, checksummed zstandard files
``warc``               web archives, and making whole-file gzip archives seekable
=====================  =======================================================================

Each operator selects only the columns it needs, so extra input columns never cause name collisions. Operators that
filter or classify rows return the full input row unchanged in a ``document`` struct column. Texts are never
truncated, and an empty input produces an empty result.
"""
