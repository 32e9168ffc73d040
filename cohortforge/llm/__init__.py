"""Preparing text corpora for language-model training: quality, deduplication, licences,
decontamination, language, personal data, web archives and source mixing."""
