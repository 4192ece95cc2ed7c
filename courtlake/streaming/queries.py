"""Replay a snapshot directory through each streaming job into a scratch warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.functions.ids import game_id
from courtlake.operators.frames import union_all
from courtlake.plans.silver import count_rows_by_key
from courtlake.runtime import checkpoint, run_concurrently
from courtlake.schemas import APIS, GAME_KEY
from courtlake.sources.buckets import Scope
from courtlake.sources.snapshot import Snapshot
from courtlake.sources.warehouse import Warehouse
from courtlake.streaming import monitors
