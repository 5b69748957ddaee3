"""Operators that prepare a text corpus for training a language model.

| Module | What it does |
| --- | --- |
| `toxicity` | Scores texts with a character n-gram classifier on naive Bayes features |
| `quality` | Ranks texts with a Bradley-Terry model and filters them at a quantile threshold |
| `language` | Detects a text's language by cross-parsing it against suffix automata |
| `line_dedup` | Deduplicates lines across documents |
| `near_duplicates` | Clusters documents by the weighted Jaccard similarity of their shingles |
| `decontamination` | Finds benchmark items inside documents with SimHash windows |
| `language_model` | Scores texts with n-gram counts stored in a log-frequency Bloom filter |
| `token_counts` | Updates token counts incrementally as documents are edited |
| `packing` | Packs tokenized documents into fixed-length sequences |
| `neighbours` | Finds nearest neighbours using random projections and kd-trees |

Documents are rows with an integer `doc_id` and a string `text`. `queries` applies each operator
to a directory of tables. The rest of the library does not depend on this package.
"""

from heliomark.session import register_module_by_value

register_module_by_value(__name__)
