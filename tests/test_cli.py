"""End-to-end CLI tests, from ingesting crawler files to inspecting predictions."""

from pathlib import Path

import pytest

from stallwise.cli import main
from stallwise.sources.tables import API_PAGES
from stallwise.sources.workspace import Workspace
from tests.support import run_sql


@pytest.fixture(scope="module")
def trained(spark, sample_data, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("crawled")
    workspace_dir = str(tmp_path_factory.mktemp("work"))
    for file in run_sql(sample_data, "FROM crawl_files"):
        path = Path(crawl_dir, file["file_path"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["file_text"] or "", encoding="utf-8")
    main(["merge", workspace_dir, str(crawl_dir)])
    main(["run", workspace_dir, "--no-reports", "--labels", "rules", "--cap-reviews"])
    main(["score", workspace_dir])
    return Workspace.at(spark, workspace_dir)


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["models"], "Naive Bayes"),
        (["models", "--leakage"], "realistic_strict"),
        (["search", "MÃ"], "true"),
        (["browse"], "count"),
        (["browse", "--category", "Ốp lưng"], "Ốp lưng"),
        (["mistakes"], "false"),
        (["draw", "--seed", "1"], "Best Deal ->"),
        (["recrawl"], "inserted"),
        (["recrawl", "--relabel"], "changed"),
    ],
    ids=lambda value: " ".join(value) if isinstance(value, list) else "",
)
def test_command_output_on_trained_workspace(trained, capsys, command, expected):
    main([command[0], trained.root.path, *command[1:]])
    assert expected in capsys.readouterr().out


def test_classify_and_label_preserve_feature_table_row_count(trained, workspace):
    features_dir = trained.latest("features")
    main(["classify", trained.root.path, features_dir.path_of("features")])
    main(
        [
            "label",
            workspace.root.path,
            features_dir.path_of("features"),
            "--min-seeds",
            "9999",
        ]
    )
    n_products = features_dir.read_table("features").count()
    assert trained.latest("classify").read_table("predictions").count() == n_products
    assert workspace.latest("label").read_table("labeled").count() == n_products


def test_show_prints_product_with_probabilities(trained, capsys):
    product = (
        trained.latest("score").read_table("scored").filter("id IS NOT NULL").first()
    )
    main(["show", trained.root.path, product.platform, product.id])
    output = capsys.readouterr().out
    assert product.global_product_id in output and output.count("Best Deal ->") == 1


def test_stream_prints_output_table(tiny_data, workspace, capsys):
    main(["stream", workspace.root.path, tiny_data, "quality"])
    assert "Alvio" in capsys.readouterr().out
