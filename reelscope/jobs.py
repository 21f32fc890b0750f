"""Every folder-level job by name: ``JOBS["word_cloud_short"](spark, tables_dir)``."""

from __future__ import annotations

from reelscope.plans import (audience_flow, backtest, catalog, cloud_refresh, fair_scores, rater_groups, ratings,
                             recommendations, review_scores, reviews, season_history, tags, wordcloud)
from reelscope.streaming import review_edits
from reelscope.streaming import reviews as streaming

_MODULES = (reviews, catalog, season_history, wordcloud, cloud_refresh, tags, ratings, rater_groups, fair_scores,
            audience_flow, backtest, recommendations, review_scores, streaming, review_edits)

JOBS = {name[: -len("_job")]: fn
        for module in _MODULES for name, fn in sorted(vars(module).items())
        if name.endswith("_job") and callable(fn)}
