import pytest

from millrace.errors import ModelNotFoundError
from millrace.ml.registry import (
    ARCHIVED,
    PRODUCTION,
    UNASSIGNED,
    ModelRegistry,
    set_model_stage,
)
from tests.support import collect_sorted_tuples


@pytest.fixture
def registry(spark, tmp_path):
    model_registry = ModelRegistry(spark, tmp_path)
    model_registry.register("risk", "first run", "first path", 0.9, PRODUCTION)
    model_registry.register("other", "other run", "other path", 0.1, PRODUCTION)
    model_registry.register("risk", "second run", "second path", 0.8)
    return model_registry


def stages(versions_df):
    return collect_sorted_tuples(versions_df, "model_name", "model_version", "stage")


def test_register_numbers_versions_per_model_and_is_idempotent_per_run(registry):
    assert (
        registry.register("risk", "second run", "elsewhere", 0.0).model_path
        == "second path"
    )
    assert stages(registry.versions()) == [
        ("other", 1, PRODUCTION),
        ("risk", 1, PRODUCTION),
        ("risk", 2, UNASSIGNED),
    ]
    assert registry.resolve("risk").model_path == "first path"
    with pytest.raises(ModelNotFoundError):
        registry.resolve("risk", "Staging")


def test_promotion_archives_previous_production_version_of_same_model_only(
    spark, tmp_path, registry
):
    with pytest.raises(ModelNotFoundError):
        registry.set_stages("risk", {2: PRODUCTION, 3: ARCHIVED})
    assert registry.resolve("risk").model_version == 1

    set_model_stage(spark, tmp_path, "risk", 2, PRODUCTION)
    registry = ModelRegistry(spark, tmp_path)
    assert stages(registry.versions()) == [
        ("other", 1, PRODUCTION),
        ("risk", 1, ARCHIVED),
        ("risk", 2, PRODUCTION),
    ]
    registry.register("risk", "third run", "third path", 0.7, PRODUCTION)
    assert [stage for *_, stage in stages(registry.versions())] == [
        PRODUCTION,
        ARCHIVED,
        ARCHIVED,
        PRODUCTION,
    ]
