SELECT @surrogate_key(branch_id) AS BranchKey, *
FROM silver_branches
