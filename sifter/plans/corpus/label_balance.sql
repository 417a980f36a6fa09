SELECT split, label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM {{ingest_posts}}
GROUP BY split, label
