"""Preparing text for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``source``, ``lang``) or of web pages (``page_id``, ``url``,
``html``):

* ``mixing`` - a training order that mixes sources to target weights.
* ``near`` - near-duplicate groups by min-max hashing.
* ``sharding`` - stable placement of rows on shards by a lookup table.
* ``repeats`` - removal of passages that earlier documents already hold.
* ``urls`` - allow and block rules over hosts and paths.
* ``pages`` - the main text of web pages.
* ``quality`` - rules that reject text unlike its language.
* ``bpe`` - byte-level BPE token ids and back.
* ``warc`` - web archives compressed with a shared dictionary.
* ``exact`` - an index of text digests that finds exact copies.

``queries`` binds each operator to the tables of one data folder.
"""
