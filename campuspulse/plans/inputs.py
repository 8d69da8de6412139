"""Shared, lazily built inputs of the query plans over one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from campuspulse.operators import decode, enrich, registry, rooms
from campuspulse.sources.tables import TOPICS, Tables


class Inputs:
    """Decoded and enriched frames of one data folder, each built once per plan."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = Tables(spark, data_dir)

    # raw topics -----------------------------------------------------------
    def raw(self, topic: str) -> DataFrame:
        return self.tables.topic(topic)

    def raw_topics(self, topics=TOPICS) -> dict[str, DataFrame]:
        return {t: self.raw(t) for t in topics}

    # dimensions -------------------------------------------------------------
    @cached_property
    def dim(self) -> DataFrame:
        return enrich.user_dimension(self.tables.users(), self.tables.schools())

    # coursework -------------------------------------------------------------
    @cached_property
    def works(self) -> DataFrame:
        return decode.works(self.raw("oplog"))

    @cached_property
    def works_enriched(self) -> DataFrame:
        return enrich.enrich_lookup(self.works, self.dim)

    @cached_property
    def work_registry(self) -> DataFrame:
        return registry.work_registry(self.works_enriched)

    @cached_property
    def patches(self) -> DataFrame:
        return decode.decode_patch(self.raw("oplog"))

    @cached_property
    def attached_work(self) -> DataFrame:
        return registry.attach_work(self.patches.filter("entity = 'handin'"), self.work_registry)

    @cached_property
    def games(self) -> DataFrame:
        return decode.games(self.raw("oplog"))

    @cached_property
    def timed_submissions(self) -> DataFrame:
        return decode.submissions(self.raw("oplog"), timed_only=True)

    @cached_property
    def room_inserts(self) -> DataFrame:
        return decode.rooms(self.raw("oplog"))

    @cached_property
    def room_registry(self) -> DataFrame:
        return registry.room_registry(self.room_inserts, self.dim, self.tables.teacher_subjects())

    @cached_property
    def room_rosters(self) -> DataFrame:
        return registry.apply_roster(self.room_registry, self.patches)

    # classroom --------------------------------------------------------------
    @cached_property
    def channel(self) -> DataFrame:
        return decode.decode_channel_log(self.raw("channel"))

    @cached_property
    def attached_room(self) -> DataFrame:
        return registry.attach_room(self.channel, self.room_registry, self.patches)

    def room_timeline(self, chunk_seconds: int | None = 3600) -> DataFrame:
        return rooms.room_timeline(self.attached_room, chunk_seconds=chunk_seconds)

    # activity ---------------------------------------------------------------
    @cached_property
    def access(self) -> DataFrame:
        return decode.decode_access_log(self.raw("access"))

    @cached_property
    def enriched_requests(self) -> DataFrame:
        return enrich.enrich_strict(decode.drop_anonymous(self.access), self.dim)

    # messaging --------------------------------------------------------------
    @cached_property
    def binlog_rows(self) -> DataFrame:
        return decode.decode_binlog(self.raw("binlog"))

    @cached_property
    def routed_binlog(self) -> DataFrame:
        return decode.route_binlog(self.binlog_rows)

    @cached_property
    def attached_group(self) -> DataFrame:
        return registry.attach_group(self.routed_binlog, self.tables.chat_groups())

    # presence ---------------------------------------------------------------
    @cached_property
    def presence(self) -> DataFrame:
        return decode.decode_presence_log(self.raw("presence"))

    @cached_property
    def resolved(self) -> DataFrame:
        return enrich.resolve_client(
            self.presence, self.tables.device_bindings(), self.tables.users(), self.tables.schools()
        )
