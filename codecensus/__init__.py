"""codecensus: Spark jobs that clean and analyse source-code repository metadata.

The library reads exports of repository languages, licenses, file listings,
sampled file bodies and commits, cleans their nested text columns once with
built-in Spark expressions, and answers questions about language popularity,
licensing, branch naming, documentation, build tools, commit activity,
imported dependencies and the commit graph.  Every analysis is a lazy
DataFrame function; nothing is collected to the driver.
"""

__version__ = "0.1.0"
