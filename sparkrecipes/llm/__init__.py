"""Preparing text for training language models: quality rules, repeated
lines, personal data, language identification, near duplicates, benchmark
passages, source mixing, sharding, language-model scores and token counts.

Every module holds one operator with its general interface; `jobs` applies
the operators to the stored `documents` tables. Texts may be null or empty
(both hold no words), rows may repeat, and further columns pass through
untouched unless an operator's docstring says otherwise.
"""
