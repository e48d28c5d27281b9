"""Expected-result SQL (DuckDB dialect) of the jobs whose result plain SQL can state.

Each statement lives beside its job; this table only names them.
"""

from moodflow.plans import loading, text

EXPECTED_RESULT_SQL: dict[str, str] = {
    "drop_neutral": loading.NON_NEUTRAL_ROWS_SQL,
    "binarize_labels": loading.BINARY_LABELS_SQL,
    "select_labeled": loading.LABELED_TEXT_SQL,
    "shuffle_rows": loading.SEEDED_ORDER_SQL,
    "split_train_val": loading.TRAIN_VAL_CUT_SQL,
    "load_datasets": loading.LABELLED_SPLITS_SQL,
    "class_balance": loading.SPLIT_LABEL_COUNTS_SQL,
    "assign_batches": loading.EPOCH_BATCHES_SQL,
    "dedupe_posts": loading.FIRST_LINE_PER_ID_SQL,
    "label_conflicts": loading.CONFLICTING_LABELS_SQL,
    "word_ids": loading.LAST_LINE_PER_WORD_SQL,
    "user_activity": loading.TOP_AUTHORS_SQL,
    "user_sentiment": loading.AUTHOR_POSITIVE_SHARE_SQL,
    "daily_sentiment": loading.DAILY_POLARITY_SQL,
    "flag_late_posts": loading.LATE_POSTS_SQL,
    "majority_baseline": loading.MAJORITY_CLASS_SQL,
    "parse_post_dates": loading.POST_TIMES_SQL,
    "hashtag_counts": text.HASHTAG_COUNTS_SQL,
    "post_quality_report": loading.EXPORT_FAULTS_SQL,
}
