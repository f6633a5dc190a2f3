"""Preparation of text corpora for training language models, written as Spark jobs.

Every module holds one operation on a table of documents (``doc_id``, ``text``)
or conversations:

* ``lm_scoring``      - cross-entropy difference between two n-gram models.
* ``quality``         - factorisation machine that scores text quality.
* ``chat_format``     - canonical chat turns and a training format with a loss mask.
* ``toxicity``        - ordinal regression over toxicity grades.
* ``line_dedup``      - removal of lines that spread over many sites.
* ``personal_data``   - spans of e-mail addresses, phone numbers and the like.
* ``bpe``             - encoding to token ids and decoding.
* ``ngram_join``      - near-duplicate join on word n-grams.
* ``fingerprints``    - stop-word anchored document fingerprints.
* ``contamination``   - benchmark passages inside documents.
* ``source_audit``    - how far the vocabularies of sources lie apart.
* ``vector_search``   - nearest neighbours of embedding vectors.
* ``filter_audit``    - what filters remove, in every order.

``batches`` and ``words`` are the helpers they share. Rows that carry a null text
are treated as rows with an empty text throughout, and columns of the input
other than the ones an operation names are ignored, so they may have any name.
"""
