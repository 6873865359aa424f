WITH RECURSIVE /*fork_families*/
SELECT repo_name, cluster FROM fork_families
