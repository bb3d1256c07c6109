"""Command-line interface: ``python -m chalkline.llm JOB --data FOLDER [--output FOLDER]``."""

from chalkline.cli import main
from chalkline.llm import (
    bpe,
    embedding_dedup,
    fingerprints,
    html_text,
    jaccard_join,
    line_dedup,
    lm_scoring,
    mixing,
    quality,
    url_filter,
)

JOBS_BY_SUBJECT = {
    "Pages": [url_filter.url_verdicts, html_text.page_texts],
    "Scores": [quality.quality_scores, lm_scoring.language_model_scores],
    "Duplicates": [
        fingerprints.document_fingerprints,
        line_dedup.deduplicated_lines,
        jaccard_join.near_duplicate_documents,
        embedding_dedup.near_duplicate_embeddings,
    ],
    "Training": [mixing.source_mix, bpe.token_digests],
}

if __name__ == "__main__":
    main(subjects=JOBS_BY_SUBJECT)
