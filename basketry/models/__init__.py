"""The data model: staging views, the star schema, the feature mart and analyst-facing views."""
