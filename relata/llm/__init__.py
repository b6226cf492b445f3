"""Operations on text corpora for preparing language-model training data.

Each module is one operation over a ``documents`` table (doc_id, text,
source, ...) or a ``pages`` table (page_id, url, html). Nothing else in the
library depends on this subpackage.
"""
