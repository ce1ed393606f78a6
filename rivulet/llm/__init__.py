"""Preparing text corpora for language-model training: filters, joins, mixes and encoded output."""
