"""Tests for the corpus jobs and pipeline on sample, edge-case and empty tables."""

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pytest

import corpus_pipeline
from petrichor.llm import queries, queries_sql
from tests.builders import append_to_table, read_sample_table
from tests.llm import brute_force
from tests.llm.builders import INSULTS, make_near_duplicate, generate_text
from tests.support import assert_same_rows, roc_auc

TABLES = ("documents", "labels", "benchmark", "pages")
PAGE_JOBS = (queries.url_verdicts, queries.archive_roundtrip)
PACKING_JOBS = (corpus_pipeline.run, queries.packed_sequences)
DOCUMENT_JOBS = (
    queries.similarity_components,
    queries.personal_data,
    queries.license_labels,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.document_languages,
)
JOBS = (*PACKING_JOBS, *PAGE_JOBS, *DOCUMENT_JOBS)
SQL_BY_JOB = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.similarity_components: queries_sql.SIMILARITY_COMPONENTS,
    queries.archive_roundtrip: queries_sql.ARCHIVED_RECORDS,
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "spans",
    "found",
    "size",
    "count",
    "label",
    "host",
    "a.b",
)

QUESTION = generate_text(900, 30)
CLEAN_DOCS = [
    *((n, generate_text(n, 150)) for n in range(60)),
    (60, None),
    (61, ""),
    (None, generate_text(62)),
]
TOXIC_DOCS = [
    (n, make_near_duplicate(generate_text(n, 150), n, 5, INSULTS))
    for n in range(100, 130)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, CLEAN_DOCS[1][1]),
    (201, make_near_duplicate(CLEAN_DOCS[2][1], 0, 2)),
]
# A very long document that ends with a benchmark passage and synthetic PII.
CONTAMINATED_DOC = (
    300,
    f"{generate_text(300, 50_000)}: {QUESTION}. Write to someone@example.org",
)


@pytest.fixture(scope="module")
def folders(sample, tmp_path_factory):
    edge_case_dir, empty_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("odd", "empty")
    )
    docs = [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC]
    pages = [
        {"page_id": n, "url": f"http://h{n}.test/", "html": text} for n, text in docs
    ]
    rows_by_table = {
        "documents": [
            {"doc_id": n, "text": text, "lang": text and "en"} for n, text in docs
        ],
        "labels": [
            {"doc_id": n, "toxic": int((n, text) in TOXIC_DOCS)} for n, text in docs
        ]
        + [{}],
        "benchmark": [{"item_id": 1, "text": QUESTION}] * 2 + [{}],
        "pages": [*pages, {}],
    }
    for name in TABLES:
        schema = read_sample_table(sample, name).schema.remove_metadata()
        table = pa.Table.from_pylist(rows_by_table[name], schema)
        append_to_table(empty_dir, name, table[:0])
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.array(["mine"] * len(table)))
        append_to_table(edge_case_dir, name, table)
    return {
        "sample": sample,
        "odd": edge_case_dir,
        "empty": empty_dir,
        "stages": f"{edge_case_dir}/stages",
    }


@pytest.fixture(scope="module")
def result(spark, folders):
    """Yield a job output getter. A dataset's jobs run concurrently, as one leaves most cores idle."""

    def run_job(job, dataset):
        stage_args = (
            [folders["stages"]]
            if (job, dataset) == (corpus_pipeline.run, "odd")
            else []
        )
        return job(spark, folders[dataset], *stage_args).toArrow()

    @cache
    def submit_jobs(dataset):
        jobs = JOBS[1:] if dataset == "sample" else JOBS
        return {job: executor.submit(run_job, job, dataset) for job in jobs}

    executor = ThreadPoolExecutor(max_workers=6)
    yield lambda job, dataset="sample": submit_jobs(dataset)[job].result()
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def beside_input(result, sample):
    """Return a function that joins a job's sample output to the input documents and labels."""
    labelled_docs = read_sample_table(sample, "documents").join(
        read_sample_table(sample, "labels"), "doc_id"
    )
    return (
        lambda job: result(job)
        .join(labelled_docs, "doc_id", join_type="full outer")
        .to_pandas()
    )


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(sample, result, job):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, read_sample_table(sample, name))
        assert_same_rows(result(job), connection.sql(SQL_BY_JOB[job]).to_arrow_table())


def test_personal_data_lists_baseline_spans_first(beside_input):
    for row in beside_input(queries.personal_data).itertuples():
        spans = brute_force.find_pii_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert row.spans.startswith(serialized_spans)
        for start, end in re.findall(
            r":(\d+):(\d+)", row.spans.removeprefix(serialized_spans)
        ):
            prefix = row.text[: int(start)]
            value = row.text[int(start) : int(end)]
            assert prefix.lower().endswith('token = "') or brute_force.find_pii_spans(
                value
            )


def test_license_phrase_counts_and_positions_match_brute_force(beside_input):
    phrases = [
        ("cc", "by"),
        ("general", "public", "license"),
        ("all", "rights", "reserved"),
    ]
    for row in beside_input(queries.license_labels).fillna(-1).itertuples():
        words = tuple(brute_force.words(row.text, brute_force.ALPHANUMERIC))
        positions = [
            i for i in range(len(words)) for p in phrases if words[i : i + len(p)] == p
        ]
        assert (row.n_words, row.n_base) == (len(words), len(positions))
        assert (row.first_word, row.last_word) == (
            min(positions, default=-1),
            max(positions, default=-1),
        )
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}


def test_models_are_accurate_on_held_out_documents(beside_input):
    toxicity = beside_input(queries.toxicity_scores)
    assert list(toxicity.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in toxicity.doc_id
    ]
    test_set = toxicity[toxicity.held_out].dropna()
    assert roc_auc(test_set.toxic, test_set.score) > 0.9
    assert (test_set.predicted == test_set.toxic).mean() > 0.95
    languages = beside_input(queries.document_languages).query("held_out")
    assert (languages.lang_pred == languages.lang).mean() > 0.99
    quality = beside_input(queries.quality_verdicts).dropna()
    assert not quality[quality.base_failed].kept.any()
    assert quality[~quality.base_failed].eval("kept == quality").mean() > 0.99


def test_held_out_labels_do_not_leak_into_predictions(spark, sample, result, data_dir):
    for name, label_col, wrong_label in (
        ("documents", "lang", "xx"),
        ("labels", "toxic", 1),
    ):
        table = read_sample_table(sample, name)
        held_out = [zlib.crc32(b"%d" % n) % 3 == 1 for n in table["doc_id"].to_pylist()]
        corrupted_labels = pc.if_else(
            held_out, pa.scalar(wrong_label, table[label_col].type), table[label_col]
        )
        append_to_table(
            data_dir,
            name,
            table.drop_columns(label_col).append_column(label_col, corrupted_labels),
        )
    for job in (queries.toxicity_scores, queries.document_languages):
        assert_same_rows(job(spark, data_dir), result(job), tolerance=1e-4)


def test_sample_packs_into_nearly_full_sequences(result):
    pieces = result(queries.packed_sequences)
    min_sequences = pc.sum(pieces["length"]).as_py() / 1024
    assert brute_force.count_sequences(pieces.to_pylist(), 1024) < 1.01 * min_sequences


@pytest.mark.parametrize("job", PAGE_JOBS + DOCUMENT_JOBS)
def test_returns_one_result_per_edge_case_row(folders, result, job):
    key, table_name = (
        ("page_id", "pages") if job in PAGE_JOBS else ("doc_id", "documents")
    )
    output = result(job, "odd")
    assert_same_rows(
        output.select([key]),
        read_sample_table(folders["odd"], table_name).select([key]),
    )
    nullable_columns = {
        key,
        "rule",
        "refers_to",
        "component_id",
        "first_word",
        "last_word",
    }
    assert {
        name for name in output.column_names if output[name].null_count
    } <= nullable_columns


def test_each_pipeline_stage_changes_only_targeted_rows(spark, folders, result):
    pieces = result(corpus_pipeline.run, "odd").to_pylist()
    decontaminated_text = CONTAMINATED_DOC[1].replace(QUESTION, "")
    expected = {
        "toxicity": [*CLEAN_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC],
        "near_duplicates": [*CLEAN_DOCS, CONTAMINATED_DOC],
        "decontamination": [*CLEAN_DOCS, (300, decontaminated_text)],
        "personal_data": [
            *CLEAN_DOCS,
            (300, decontaminated_text.replace("someone@example.org", "[EMAIL]")),
        ],
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == [*expected, "packing"]
    for name, rows in expected.items():
        stage_df = spark.read.parquet(f"{folders['stages']}/{name}")
        assert (
            stage_df.dtypes
            == queries.read_table(spark, folders["odd"], "documents").dtypes
        )
        assert sorted((row[:2] for row in stage_df.collect()), key=str) == sorted(
            rows, key=str
        )
    assert {piece["doc_id"] for piece in pieces} == {300, *dict(CLEAN_DOCS)}
    assert brute_force.count_sequences(pieces, 1024)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_result(result, job):
    output = result(job, "empty")
    assert (
        output.num_rows == 0 and output.schema.types == result(job, "odd").schema.types
    )
