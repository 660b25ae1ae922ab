"""Preparing text for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``source``, ...), vectors or web captures:

* ``language_id``      predicts each text's language;
* ``exact_dedup``      finds identical texts;
* ``simhash_dedup``    groups texts whose SimHash fingerprints nearly agree;
* ``embedding_dedup``  groups vectors with a high cosine;
* ``source_mix``       repeats or thins sources to reach target weights;
* ``packing``          fills fixed-length training sequences with documents;
* ``quality``          scores text quality from labelled examples;
* ``surrogates``       replaces personal data by consistent stand-ins;
* ``token_counts``     counts BPE tokens;
* ``revisits``         resolves "not modified" web captures.

``jobs`` applies them to a folder of tables. Operators read the columns they
name and ignore all others, so extra columns never clash with their own.
Tables that an operator needs twice are written to the cluster's shared
folder (see ``costbook.session``), so a lost executor costs one task, not the
work before it.
"""
