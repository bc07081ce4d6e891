"""Versions of models: early stopping, what a stopped save leaves, and which version is used."""

from __future__ import annotations

import pytest

from skiplens.models import store


def test_a_stopped_save_leaves_the_current_version_in_use(spark, tmp_path):
    root = str(tmp_path)
    write = lambda folder: store.write_text(spark, f"{folder}/model", "weights")

    def stops(folder):
        write(folder)
        raise RuntimeError("stopped")

    assert store.versions(spark, root) == {} and store.promotions(spark, root) == []
    assert store.save_version(spark, root, write, {"n": 1}) == 1
    store.promote(spark, root, 1)
    with pytest.raises(RuntimeError):
        store.save_version(spark, root, stops, {"n": 2})
    assert list(store.versions(spark, root)) == [1] == store.promotions(spark, root)
    assert store.save_version(spark, root, write, {"n": 3}) == 2
    assert store.promotions(spark, root)[-1] == 1
    store.promote(spark, root, 2)
    assert store.promotions(spark, root)[-1] == 2
    assert [store.load_manifest(spark, folder)["n"] for _, folder in sorted(store.versions(spark, root).items())] == [1, 3]
    store.promote(spark, root, 1)
    assert store.promotions(spark, root) == [1, 2, 1]
    with pytest.raises(ValueError):
        store.promote(spark, root, 7)
