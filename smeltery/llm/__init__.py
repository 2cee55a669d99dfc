"""Operators that turn a web crawl into training data for language models.

``warc``, ``derivatives``  web archives, and the metadata and plain text extracted from their responses
``url_lists``              URL filtering by the blocklists and allowlists in effect at fetch time
``quality``, ``toxicity``  classifiers fitted on a bounded sample of labelled documents
``class_lm``               perplexity under a class-based n-gram model of the corpus
``jaccard_join``           near-duplicate detection by Jaccard similarity of word shingles
``vector_dedup``           near-duplicate detection by cosine similarity of embeddings
``decontamination``        exact and fuzzy matching of benchmark items in documents
``credentials``            detection of secrets and their associated account names and endpoints
``tokens``, ``packing``    token ids packed into training sequences

Nothing else in the library depends on this package.
"""
