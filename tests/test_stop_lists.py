"""A stop list too large to inline is applied with joins and gives the same results."""

from __future__ import annotations

import pytest

from threadlens.operators import stopwords
from threadlens.plans import feed_reports, text_views


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("query", [
    feed_reports.word_counts, feed_reports.community_top_nouns, feed_reports.token_table,
    text_views.remove_stop_words, text_views.remove_stop_words_custom, text_views.join_split_tokens,
    text_views.pos_tag_tokens, text_views.extract_nouns_per_comment,
])
def test_table_backed_list_matches_inline_list(spark, odd_dir, monkeypatch, query):
    inline = rows(query(spark, odd_dir))
    monkeypatch.setattr(stopwords, "MAX_INLINE_STOP_WORDS", 0)
    assert not stopwords.StopList.load(spark, odd_dir).inline
    assert rows(query(spark, odd_dir)) == inline
