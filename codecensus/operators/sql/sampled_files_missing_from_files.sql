SELECT c.id, c.sample_repo_name, c.sample_path FROM contents c
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.repo_name = c.sample_repo_name AND f.ref = c.sample_ref
                  AND f.path = c.sample_path AND f.id = c.id)
