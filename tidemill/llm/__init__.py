"""Preparing text corpora for language-model training, as Spark jobs.

Every module holds one operation on a table of documents (``doc_id``, ``text``
and, where needed, ``lang`` and ``source``) or of embedding vectors:

* ``sharding``         -- virtual slots and a versioned slot-to-shard map.
* ``licenses``         -- licence phrases and notices by diagonal voting.
* ``vector_search``    -- exact top-k inner products over an impact-ordered index.
* ``credentials``      -- leaked secrets by patterns and compression novelty.
* ``near_duplicates``  -- near-copies by fast similarity sketches.
* ``mixing``           -- repeating documents until sources reach target weights.
* ``bpe``              -- byte-pair encoding and decoding over a trie of words.
* ``repeated_text``    -- removing passages that stand earlier in the corpus.
* ``quality``          -- threshold rules in one projection.
* ``language``         -- language identification by compression.
* ``suffix_tree``      -- text probabilities by a probabilistic suffix tree over words.
* ``vector_codes``     -- vectors as one byte per part, with exact integer codebooks.
* ``hard_negatives``   -- rows of other labels that score nearly like a positive, by an R-tree.

``graph`` has the connected components that near-duplicate groups need, and
``exact_integers`` the arithmetic of the vector operations.
"""
