"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface and, at its end, the job that applies it
to the tables of a data folder:

* ``quality``      – base rules and a calibrated n-gram classifier that keep good documents
* ``token_files``  – token ids as compressed byte planes with an index
* ``packing``      – documents packed into training sequences
* ``warc``         – web archives in which repeated payloads become revisit records
* ``passages``     – removal of passages that occur more than once
* ``toxicity``     – a subword-bag classifier for toxic documents
* ``exact``        – groups of equal documents
* ``mixing``       – sources mixed to target weights
* ``simhash``      – groups of nearly equal documents
* ``lm_score``     – documents scored by how much they resemble a target corpus
* ``piecewise``    – fingerprints that stay alike when a part of a text changes
* ``align``        – the tokens of two tokenizers, aligned
* ``negatives``    – hard negatives for embedding models

``text``, ``tokens``, ``ngrams``, ``packed`` and ``components`` hold what several of them share.
"""
