"""Location and resident pipelines built on the raw responses from a daily crawl of a paginated JSON API."""
