"""Tests for the publisher's output documents and its state across crashes and shutdown."""

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from cuffline import schemas
from cuffline.operators import crisis_states, directory
from cuffline.operators.observations import inspect_messages
from cuffline.sinks.layout import PublisherSinks
from cuffline.sources.replay import Replay
from cuffline.sources.streams import read_folder_stream
from cuffline.storage import Location
from cuffline.streaming.publisher import Publisher, PublisherContext
from tests.builders import (
    DAY_SECONDS,
    START,
    timestamp_at,
    make_dataframe,
    profile,
    make_reading,
    rows_of,
    make_saved_state,
)
from tests.comparison import run_sql

HIGH_PRESSURE = (190, 100)

FIRST_DELIVERY = [
    make_reading(1, 1, HIGH_PRESSURE, id_praticien="d1"),
    make_reading(2, 2, (0, 0)),
    make_reading(3, 3, patient="refused"),
    make_reading(4, 4, HIGH_PRESSURE, duree_crise_secondes=30.0),
]
SECOND_DELIVERY = [
    FIRST_DELIVERY[-1],
    make_reading(5, 5, patient="p2"),
    make_reading(6, 33),
    make_reading(7, 40, patient="p2"),
]


class CrashingPublisher(Publisher):
    def write_batch(self, batch_df, batch_id):
        super().write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("crash")


@pytest.fixture(scope="module")
def publisher(spark, tmp_path_factory):
    """Return a publisher restarted after a crash in the second batch and not yet closed."""
    root = Location(spark, str(tmp_path_factory.mktemp("published")))
    states = [
        make_saved_state("p1", compteur_mesures_anormales=1),
        make_saved_state(
            "p2",
            en_crise=True,
            ts_debut_crise=timestamp_at(-10).timestamp(),
            duree_crise_secondes=50,
        ),
        {"state_key": "other", "state_json": "not JSON", "saved_at": timestamp_at(-1)},
    ]
    context = PublisherContext(
        make_dataframe(
            spark,
            [profile(nom=' "Zoé" '), profile("p2"), profile("refused", age=None)],
            schemas.PROFILE,
        ),
        make_dataframe(
            spark,
            [{"id_praticien": "d1", "nom_praticien": "Dr A B"}],
            schemas.PRACTITIONER,
        ),
        make_dataframe(spark, states, schemas.STATE_ENTRY),
        START,
    )
    rows = [
        row | {"part": n}
        for n, delivery in enumerate((FIRST_DELIVERY, SECOND_DELIVERY))
        for row in delivery
    ]
    replay = Replay(
        make_dataframe(spark, rows, schemas.READING | {"part": "int"}),
        root / "source",
        col("part"),
    )
    stream_df = replay.stream.drop("part")
    publisher_args = (
        context,
        PublisherSinks.under(root),
        root / "progress",
    )
    crashing_publisher = CrashingPublisher(*publisher_args)
    crashing_publisher.open()
    with pytest.raises(StreamingQueryException, match="crash"):
        for _ in replay.deliveries():
            crashing_publisher.process(stream_df)
    restarted_publisher = Publisher(*publisher_args)
    restarted_publisher.open()
    restarted_publisher.process(stream_df)
    return restarted_publisher


def test_each_valid_reading_is_published_exactly_once(publisher):
    published_df = inspect_messages(publisher.sinks.observations.read())
    assert rows_of(published_df, "id", "msg_key", "crisis_marked", "reason") == [
        ("obs-1", "p1", False, None),
        ("obs-4", "p1", True, None),
        ("obs-5", "p2", True, None),
        ("obs-6", "p1", True, None),
        ("obs-7", "p2", False, None),
    ]
    rejected_rows = rows_of(publisher.sinks.held_back.read(), "reading_id", "reason")
    assert rejected_rows == [(2, "missing"), (3, "refused"), (4, "repeated")]
    assert list(publisher.metrics.final_statistics().values())[:3] == [5, 1, 1]


def test_published_patients_populate_directory(publisher):
    changes_df = directory.changes(
        directory.inspect_patient_messages(publisher.sinks.patients.read())
    )
    assert rows_of(changes_df, "id_patient", "nom", "birth_date") == [
        ("p1", ' "Zoé" ', "1986-01-01"),
        ("p2", "Test", "1986-01-01"),
    ]
    assert publisher.sinks.practitioners.read().count() == 1


def test_states_are_saved_on_change_and_on_close(publisher):
    assert rows_of(publisher.store.read(), "state_key", "saved_at") == [
        ("crisis:state:p1", timestamp_at(4)),
        ("crisis:state:p2", timestamp_at(40)),
        ("other", timestamp_at(-1)),
    ]
    publisher.close()
    state_df = publisher.store.read()
    assert rows_of(state_df, "saved_at") == [
        (timestamp_at(-1),),
        (timestamp_at(40),),
        (timestamp_at(40),),
    ]
    assert rows_of(
        crisis_states.restore_states(
            state_df, publisher.ward.profiles, timestamp_at(50)
        )
    ) == [
        ("p1", "restored", True, 3, timestamp_at(4).timestamp(), 30.0),
        ("p2", "restored", False, 0, None, 50.0),
        ("refused", "absent", False, 0, None, 45.0),
    ]


def test_out_of_order_files_are_published_exactly_once(
    spark, data_root, folder, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    readings = pq.read_table(f"{data_dir}/bp_readings.parquet")
    shuffled_indices = random.Random(0).sample(range(len(readings)), len(readings))
    (tmp_path / "inbox").mkdir()
    for part in range(3):
        pq.write_table(
            readings.take(shuffled_indices[part::3]),
            tmp_path / "inbox" / f"{part}.parquet",
        )
    sinks = PublisherSinks.under(folder / "sinks")
    stream_df = read_folder_stream(
        spark, str(tmp_path / "inbox"), schemas.READING, maxFilesPerTrigger="1"
    )
    Publisher(
        PublisherContext.load(spark, data_dir, START), sinks, folder / "progress"
    ).run(stream_df)

    expected = sorted(zip(run_sql("published_readings", data_dir)["id"].to_pylist()))
    assert rows_of(sinks.observations.read(), "'obs-' || msg_offset") == expected
    assert rows_of(sinks.held_back.read(), "sum(held_rows)") == [
        (len(readings) - len(expected),)
    ]


def test_batch_writes_only_affected_patients_and_expires_stale_state(spark, folder):
    patient_ids = [f"p{n}" for n in range(1, 41)]
    context = PublisherContext(
        make_dataframe(spark, map(profile, patient_ids), schemas.PROFILE),
        make_dataframe(spark, [], schemas.PRACTITIONER),
        make_dataframe(
            spark,
            [
                make_saved_state(p, -n, compteur_mesures_anormales=2)
                for n, p in enumerate(patient_ids)
            ],
            schemas.STATE_ENTRY,
        ),
        START,
    )
    publisher = Publisher(
        context, PublisherSinks.under(folder / "sinks"), folder / "progress"
    )
    rows = [
        make_reading(1, 1),
        make_reading(2, DAY_SECONDS - 2, (0, 0)),
        make_reading(3, DAY_SECONDS + 1, HIGH_PRESSURE, "p9"),
    ]
    unexpired_states = [
        rows_of(
            publisher.store.read(), "substr(state_key, 14)", "state_json LIKE '%true%'"
        )
        for _ in publisher.replay_in_steps(
            make_dataframe(spark, rows, schemas.READING), [timestamp_at(DAY_SECONDS)]
        )
    ]
    assert unexpired_states == [[("p1", False), ("p2", False)], [("p9", True)]]
    assert publisher.store.read().count() == 40

    def count_rows_by_version(changelog) -> list[tuple]:
        return rows_of(
            spark.read.parquet(changelog.location.path).groupBy("version").count()
        )

    assert count_rows_by_version(publisher.crises.tracked) == [(1, 1), (2, 1)]
    assert count_rows_by_version(publisher.store.changes) == [
        (1, 41),
        (2, 2),
        (3, 2),
        (4, 41),
    ]
