"""Stage outputs, idempotent appends and restartable streams."""

import os

import pytest
from pyspark.sql import functions as F

from wattgap import schemas
from wattgap.plans import dashboard, linking
from wattgap.sources.files import write_table
from wattgap.sources.storage import stage_path
from wattgap.streaming import jobs as streams


def test_write_table_never_replaces_a_foreign_location(spark, tmp_path):
    foreign = tmp_path / "kept"
    foreign.mkdir()
    (foreign / "data.txt").write_text("not ours")
    df = spark.range(3)
    with pytest.raises(FileExistsError):
        write_table(df, str(foreign))
    assert (foreign / "data.txt").read_text() == "not ours"


def test_write_table_replaces_its_own_output(spark):
    path = stage_path(spark, "tests", "twice")
    write_table(spark.range(5), path)
    write_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_export_round_trip_keeps_repeats(spark, odd_dir):
    original = dashboard.linked(spark, odd_dir)
    back = dashboard.export_stage_table(spark, odd_dir)
    assert back.schema == schemas.LINKED
    assert original.exceptAll(back).count() == 0 and back.exceptAll(original).count() == 0


def test_append_geocodes_is_idempotent(spark, small_dir):
    store = stage_path(spark, "tests", "geo_store")
    first = linking.append_geocodes(spark, small_dir, store=store)
    n = first.count()
    second = linking.append_geocodes(spark, small_dir, store=store)
    assert second.count() == n
    stored = spark.read.parquet(f"{small_dir}/geocodes.parquet")
    new_keys = first.join(stored.select("adresse_clean"), "adresse_clean", "left_anti")
    assert new_keys.groupBy("adresse_clean").count().where("count > 1").count() == 0


def test_geocoding_rerun_adds_nothing(spark, small_dir):
    store = stage_path(spark, "tests", "meter_geo")
    first = linking.geocode_meter_addresses(spark, small_dir, store=store).count()
    again = linking.geocode_meter_addresses(spark, small_dir, store=store)
    assert again.count() == first
    assert again.groupBy("adresse_clean").count().where("count > 1").count() == 0
    assert first == linking.distinct_addresses(spark, small_dir).count()


def test_stream_geocoding_equals_batch_and_survives_restart(spark, small_dir, tmp_path):
    gaz = spark.read.schema(schemas.GAZETTEER).parquet(f"{small_dir}/gazetteer.parquet")
    store, progress = str(tmp_path / "store"), str(tmp_path / "progress")
    source = f"{small_dir}/meter_readings.parquet"
    first = streams.geocode_stream(spark, source, gaz, store, progress)
    rows = sorted(map(tuple, first.drop("geocoded_at").collect()), key=repr)
    again = streams.geocode_stream(spark, source, gaz, store, progress)
    assert sorted(map(tuple, again.drop("geocoded_at").collect()), key=repr) == rows
    batch = linking.geocode_meter_addresses(spark, small_dir, store=stage_path(spark, "tests", "cmp"))
    assert sorted(map(tuple, batch.collect()), key=repr) == rows


def test_certificate_versions_stream(spark, odd_dir, tmp_path):
    store, progress = str(tmp_path / "store"), str(tmp_path / "progress")
    source = f"{odd_dir}/certificates.parquet"
    got = streams.certificate_version_stream(spark, source, store, progress)
    again = streams.certificate_version_stream(spark, source, store, progress)
    raw = spark.read.parquet(source)
    assert again.count() == got.count() == raw.select("numero_dpe").distinct().count()
    expected = raw.groupBy("numero_dpe").agg(F.count(F.lit(1)).alias("n"))
    distinct = raw.distinct().groupBy("numero_dpe").agg(F.count(F.lit(1)).alias("v"))
    joined = got.join(expected, "numero_dpe").join(distinct, "numero_dpe")
    assert joined.where("n_received != n or n_versions != v").count() == 0


def test_read_csv_export_keeps_codes_and_nulls_missing_tokens(spark, tmp_path):
    from wattgap.sources.files import read_csv

    # Made-up meter export lines for the test.
    path = tmp_path / "meter.csv"
    path.write_text(
        "annee;numero_de_voie;type_de_voie;libelle_de_voie;code_commune;nom_commune;adresse;"
        "code_departement;code_region;nombre_de_logements;consommation_annuelle_totale_de_l_adresse_mwh\n"
        '2021;12;RUE;"DES ""LILAS""";06600;ANTIBES;12 RUE DES LILAS;06;93;4;12.5\n'
        "2022;NA;nan;X;06600;ANTIBES;;06;93;;NaN\n",
        encoding="utf-8",
    )
    rows = read_csv(spark, str(path), schemas.METER, sep=";").orderBy("annee").collect()
    assert rows[0].libelle_de_voie == 'DES "LILAS"'
    assert rows[0].code_commune == "06600" and rows[0].nombre_de_logements == 4
    assert rows[1].numero_de_voie is None and rows[1].type_de_voie is None
    assert rows[1].consommation_annuelle_totale_de_l_adresse_mwh is None


def test_read_certificate_pages_stacks_results(spark, tmp_path):
    import json

    from wattgap.sources.files import read_certificate_pages

    # Made-up downloaded pages for the test.
    pages = [
        {"results": [{"numero_dpe": "D1", "etiquette_dpe": "C", "surface_habitable_logement": 50.5}], "next": "p2"},
        {"results": [{"numero_dpe": "D2", "adresse_ban": "NA"}, {"numero_dpe": "D3"}], "next": None},
    ]
    for i, page in enumerate(pages):
        (tmp_path / f"page{i}.json").write_text(json.dumps(page), encoding="utf-8")
    df = read_certificate_pages(spark, str(tmp_path))
    assert df.schema == schemas.CERTIFICATES
    got = {r.numero_dpe: r for r in df.collect()}
    assert set(got) == {"D1", "D2", "D3"}
    assert got["D1"].surface_habitable_logement == 50.5 and got["D1"].etiquette_dpe == "C"
    assert got["D2"].adresse_ban is None and got["D3"].etiquette_dpe is None


def test_csv_stage_export_has_header_and_all_rows(spark, small_dir):
    back = dashboard.export_stage_table(spark, small_dir, fmt="csv")
    assert back.count() == spark.read.parquet(f"{small_dir}/linked_dwellings.parquet").count()


def _split_by_year(spark, source, column, folder):
    # The whole table, written as several files so a stream sees several batches.
    df = spark.read.parquet(source)
    years = sorted(r[0] for r in df.select(F.substring(column, 1, 4)).distinct().collect() if r[0])
    for i, year in enumerate(years):
        df.where(F.substring(column, 1, 4) == year).write.parquet(f"{folder}/part{i}")
    rest = df.where(F.substring(column, 1, 4).isNull() | ~F.substring(column, 1, 4).isin(*years))
    rest.write.parquet(f"{folder}/part_rest")
    return df


def test_geocode_stream_resumes_after_a_stop(spark, small_dir, tmp_path):
    source = tmp_path / "meter"
    # Three files holding different addresses, so each batch brings new keys.
    bucket = (F.abs(F.hash("adresse")) % 3 + 1000).cast("string")
    df = _split_by_year(spark, f"{small_dir}/meter_readings.parquet", bucket, source)
    files = [str(p) for p in source.glob("part*/*.parquet")]
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, f in enumerate(files):
        (flat / f"f{i}.parquet").write_bytes(open(f, "rb").read())
    gaz = spark.read.schema(schemas.GAZETTEER).parquet(f"{small_dir}/gazetteer.parquet")
    store, progress = str(tmp_path / "store"), str(tmp_path / "progress")
    partial = streams.geocode_stream(spark, str(flat), gaz, store, progress, files_per_batch=1, max_batches=1)
    n_partial = partial.count()
    full = streams.geocode_stream(spark, str(flat), gaz, store, progress, files_per_batch=1)
    keys = full.groupBy("adresse_clean").count()
    assert keys.where("count > 1").count() == 0
    assert 0 < n_partial < full.count() == linking.distinct_addresses(spark, small_dir).count()
    assert df.count() == spark.read.parquet(str(flat)).count()


def test_version_stream_resumes_after_a_stop(spark, odd_dir, tmp_path):
    source = tmp_path / "certs"
    raw = _split_by_year(spark, f"{odd_dir}/certificates.parquet", F.col("date_etablissement_dpe"), source)
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, f in enumerate(source.glob("part*/*.parquet")):
        (flat / f"f{i}.parquet").write_bytes(open(f, "rb").read())
    store, progress = str(tmp_path / "store"), str(tmp_path / "progress")
    streams.certificate_version_stream(spark, str(flat), store, progress, files_per_batch=1, max_batches=1)
    got = streams.certificate_version_stream(spark, str(flat), store, progress, files_per_batch=1)
    expected = raw.groupBy("numero_dpe").agg(F.count(F.lit(1)).alias("n"))
    distinct = raw.distinct().groupBy("numero_dpe").agg(F.count(F.lit(1)).alias("v"))
    joined = got.join(expected, "numero_dpe").join(distinct, "numero_dpe")
    assert got.count() == expected.count()
    assert joined.where("n_received != n or n_versions != v").count() == 0


def test_dashboard_refresh_twice_gives_the_same_tables(spark, small_dir):
    first = sorted(map(tuple, dashboard.refresh_dashboard_tables(spark, small_dir).collect()))
    out_dir = stage_path(spark, "tests", "refresh")
    once = sorted(map(tuple, dashboard.refresh_dashboard_tables(spark, small_dir, out_dir).collect()))
    twice = sorted(map(tuple, dashboard.refresh_dashboard_tables(spark, small_dir, out_dir).collect()))
    assert first == once == twice
    assert {name for name, _ in twice} == set(dashboard.DASHBOARD_TABLES)
    by_class = spark.read.parquet(f"{out_dir}/gap_by_class")
    assert by_class.exceptAll(dashboard.gap_by_class(spark, small_dir)).count() == 0


def test_export_twice_never_doubles(spark, small_dir):
    first = dashboard.export_stage_table(spark, small_dir).count()
    second = dashboard.export_stage_table(spark, small_dir).count()
    assert first == second == spark.read.parquet(f"{small_dir}/linked_dwellings.parquet").count()


def test_csv_keeps_whole_numbers_and_every_text(spark, tmp_path):
    from pyspark.sql.types import StructType

    from wattgap.sources.files import read_back, read_csv, write_table

    (tmp_path / "in.csv").write_text("annee,nom\n1975.0,a\n2022,b\n2.5,c\nx,None\n")
    schema = StructType.fromDDL("annee int, nom string")
    rows = read_csv(spark, str(tmp_path / "in.csv"), schema).collect()
    assert [tuple(r) for r in rows] == [(1975, "a"), (2022, "b"), (2, "c"), (None, None)]
    texts = [(1, " padded "), (2, "None"), (3, ""), (4, None), (5, 'a "b"\nc, d')]
    write_table(spark.createDataFrame(texts, schema), str(tmp_path / "out"), "csv")
    assert sorted(map(tuple, read_back(spark, str(tmp_path / "out"), schema, "csv").collect())) == texts


def test_a_cluster_needs_a_shared_folder():
    from types import SimpleNamespace

    import pytest

    from wattgap.sources.storage import checkpoint_root

    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_interrupted_writes_are_made_up_for(spark, small_dir, tmp_path):
    from wattgap.operators import ml

    # An append that was stopped before it committed leaves a folder without rows.
    store = tmp_path / "geocodes"
    (store / "_temporary").mkdir(parents=True)
    whole = linking.append_geocodes(spark, small_dir).count()
    assert linking.append_geocodes(spark, small_dir, store=str(store)).count() == whole

    # A batch of versions that was stopped before its marker was written.
    source, versions, progress = f"{small_dir}/certificates.parquet", tmp_path / "versions", str(tmp_path / "progress")
    half = versions / "batch_id=0" / "attempt=old"
    spark.read.parquet(source).limit(5).write.parquet(str(half))
    (half / "_SUCCESS").unlink()
    got = streams.certificate_version_stream(spark, source, str(versions), progress)
    assert got.agg({"n_received": "sum"}).first()[0] == spark.read.parquet(source).count()

    # Model metadata that was never committed.
    (tmp_path / "model" / "meta" / "_temporary").mkdir(parents=True)
    trained = []
    stop = lambda: trained.append(1) or (_ for _ in ()).throw(InterruptedError)
    try:
        ml.load_or_train(spark, str(tmp_path / "model"), stop)
    except InterruptedError:
        pass
    assert trained
