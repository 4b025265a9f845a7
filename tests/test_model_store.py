"""The life of a model: retrained, promoted, used for labels, and succeeded by the next month's."""

from __future__ import annotations

import tempfile
from wordmouth.plans import labels, model_store, models


def test_the_last_promotion_counts(spark, small):
    store = tempfile.mkdtemp(prefix="store-")
    for version in (models.CANDIDATE, models.PRODUCTION, models.CANDIDATE):
        model_store.promote(spark, small, store, version)
        assert model_store.in_production(spark, store) == version
