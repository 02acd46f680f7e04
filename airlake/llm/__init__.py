"""Preparing document collections for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ``source``, ...):
filters for toxic and low-quality text, a scan for secrets, four kinds of deduplication, source
mixing, language-model scoring and tokenised binary output. ``jobs`` applies them to a lake folder.
"""
