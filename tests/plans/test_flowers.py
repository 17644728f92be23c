import logging
import math
from statistics import fmean

from millrace.ml.scoring import load_model
from millrace.plans.flowers import species
from millrace.sources.parquet import read_table
from tests.support import collect_dicts, read_table_rows, collect_sorted_tuples


def test_saved_tree_predicts_known_species_for_each_valid_sample(
    spark, tmp_path, learnable_dir
):
    result_df = species.fit_species_tree(
        spark, f"{learnable_dir}/flowers.parquet", tmp_path / "model"
    )
    valid_samples = [
        (row["sample_id"], row["species"])
        for row in read_table_rows(learnable_dir, "flowers")
        if all(
            row[name] is not None and math.isfinite(row[name])
            for name in species.FEATURE_COLUMNS
        )
    ]
    assert collect_sorted_tuples(result_df, "sample_id", "species") == sorted(
        valid_samples
    )

    rows = collect_dicts(result_df)
    train_rows, test_rows = (
        [row for row in rows if row["split"] == split] for split in ("train", "test")
    )
    assert all(
        (row["split"] == "unlabelled") == (row["species"] is None) for row in rows
    )
    assert abs(len(test_rows) - len(train_rows + test_rows) / 4) <= 2.5 * math.sqrt(
        len(train_rows + test_rows)
    )
    assert {row["predicted_species"] for row in rows} <= {
        row["species"] for row in train_rows
    }
    assert (
        fmean(row["predicted_species"] == row["species"] for row in test_rows) >= 0.85
    )

    rescored_df = load_model(tmp_path / "model").transform(
        read_table(spark, learnable_dir, "flowers")
    )
    columns = ["sample_id", "predicted_species"]
    assert set(collect_sorted_tuples(result_df, *columns)) <= set(
        collect_sorted_tuples(rescored_df, *columns)
    )


def test_custom_model_file_overrides_default_model(spark, tmp_path, odd_dir, caplog):
    caplog.set_level(logging.INFO, "millrace")
    (tmp_path / "constant.json").write_text('{"class": 0}')
    paths = (
        f"{odd_dir}/flowers.parquet",
        tmp_path / "result",
        tmp_path / "constant.json",
    )
    rows = collect_dicts(
        species.score_with_model_file(spark, *paths, features=["sample_id"])
    )
    accuracy = fmean(
        row["species_index"] == 0 for row in rows if row["species_index"] is not None
    )
    assert {row["result"] for row in rows} == {0.0}
    assert f"Accuracy {accuracy} and error rate" in caplog.text
