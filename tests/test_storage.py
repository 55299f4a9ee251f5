"""Output roots and input fingerprints."""

from hiring_mart.plans.warehouse import warehouse_database
from hiring_mart.sources.storage import input_fingerprint, mart_root


def test_fingerprint_follows_a_replaced_file(spark, tmp_path):
    path = tmp_path / "a b.txt"
    path.write_text("one\n")
    before = input_fingerprint(spark.read.text(str(path)))
    assert input_fingerprint(spark.read.text(str(path))) == before
    path.write_text("one more\n")
    assert input_fingerprint(spark.read.text(str(path))) != before


def test_roots_of_uris_do_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    names = mart_root(spark, "s3a://bucket/zone"), warehouse_database("s3a://bucket/zone")
    monkeypatch.chdir(tmp_path)
    assert (mart_root(spark, "s3a://bucket/zone"), warehouse_database("s3a://bucket/zone")) == names
