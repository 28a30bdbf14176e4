"""Preparation of text corpora for language-model training: web page
extraction, url filtering, language and toxicity screening, near-duplicate
detection, mixing, tokenization and scoring."""
