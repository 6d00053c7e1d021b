"""Preparation of text corpora for language-model training, as Spark jobs.

``packing`` fills training sequences, ``byte_repeats`` and ``word_repeats`` remove repeated
passages, ``bpe`` encodes and decodes, ``vectors`` and ``jaccard`` find near duplicates,
``language_model`` scores texts, ``quality`` learns which documents to keep,
``fingerprints`` sketches documents and ``licenses`` finds license notices. ``jobs`` applies
each of them to a folder of tables. Nothing else in the library imports this subpackage.
"""
