"""The models, reports, quality checks, late-delivery handling, publishing, the full
refresh and the named jobs built on them (``queries``), with their reference SQL."""
