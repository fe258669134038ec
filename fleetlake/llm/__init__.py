"""Operators that turn a raw text corpus into training data for language models.

====================  ==========================================================================
``html_extraction``   main content extraction using message passing on the DOM tree
``quality``           perplexity filter using the Kneser-Ney models in ``kneser_ney``
``toxicity``          classifier trained on confirmed toxic and unlabelled text
``pii``               PII detection using patterns, checksums and context words
``fingerprints``      closed syncmers, used as anchors for comparing and aligning texts
``jaccard_join``      exact near-duplicate clustering using parity sketches
``substring_dedup``   deduplication of repeated passages, with a count-min prefilter
``decontamination``   benchmark contamination detection using Wu-Manber search
``bpe``               automaton-based byte-pair encoding and decoding
``token_files``       fixed-length token sequences in Arrow stream files
====================  ==========================================================================

Operators read the ``text`` column (``html`` for pages) and, when comparing documents, ``doc_id``. Those that add
columns overwrite any with the same name and preserve the rest. Nothing else in the library depends on this package.
"""
