"""Patient stay timelines: readmissions, returns, overlapping stays and readmission chains."""
