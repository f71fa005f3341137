"""Operators that prepare text corpora for language-model training.

Each module holds one operator, most with the query that applies it to the
``documents`` table:

* ``mixing``            repeats documents so that sources reach target sizes
* ``decontamination``   finds and cuts passages of benchmark items
* ``unit_dedup``        drops repeated lines or paragraphs
* ``shared_passages``   finds long passages that earlier documents have, wherever lines break
* ``language_model``    scores texts with a log-bilinear model
* ``quality_rules``     picks rule cutoffs that rarely reject good documents
* ``token_counts``      counts tokens per document in flat token files
* ``personal_data``     finds identifiers by pattern and by learned context
* ``language_id``       predicts the language of a text
* ``line_dedup``        drops runs of lines that occur elsewhere
* ``simhash``           groups near-duplicate documents by fingerprint
* ``spelling``          finds words one letter apart and the commoner spelling
* ``toxicity``          scores texts for toxicity, disguised insults included
* ``prefix_trie``       finds first turns that conversations share
"""
