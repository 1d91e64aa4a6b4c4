"""Registry of warehouse feeds, keyed by name."""

from matricula.plans.bachelor.load import BACHELOR_FEED
from matricula.plans.master.load import MASTER_FEED

FEEDS = {feed.name: feed for feed in (BACHELOR_FEED, MASTER_FEED)}
