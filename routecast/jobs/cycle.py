"""The end-to-end forecast cycle, from landed responses to published files."""

from datetime import datetime
from functools import partial

from routecast.cluster import run_concurrently
from routecast.jobs.build import Grids, publish_grids
from routecast.jobs.ingest import import_history, ingest_feed
from routecast.settings import DEFAULT_SETTINGS, Settings
from routecast.sources.feeds import FEEDS, Feed
from routecast.sources.inputs import Inputs


def run_cycle(
    inputs: Inputs, store: str, clock: datetime, settings: Settings = DEFAULT_SETTINGS
) -> Grids:
    """Ingest both feeds into ``store``, rebuild the grids from its history tables and publish them.

    Every stage is idempotent, so an interrupted cycle can be recovered by rerunning it with the
    same ``clock``.
    """

    def update_history(feed: Feed) -> tuple[str, str]:
        import_history(inputs, store, feed)
        return feed.history, ingest_feed(inputs, store, feed).history.path

    history_paths = run_concurrently(
        inputs.spark, *(partial(update_history, feed) for feed in FEEDS)
    )
    return publish_grids(inputs.moved(**dict(history_paths)), store, clock, settings)
