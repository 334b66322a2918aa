"""The candy reports in DuckDB SQL, over views named after the tables in a data directory."""

COUNT_STATS = """
SELECT sum(candy_count)::BIGINT AS total, max(candy_count) AS max_count,
       min(candy_count) AS min_count, avg(candy_count) AS avg_count, count(candy_count) AS counted
FROM candy_counts"""

STATE_AVERAGES = """
SELECT state, count(*) AS forms, avg(candy_count) AS avg_count FROM candy_counts
GROUP BY state ORDER BY forms DESC"""

FAVORITE_COLORS = """
SELECT state, color, sum(candy_count)::BIGINT AS candies,
       candies / nullif(sum(candies) OVER (PARTITION BY state), 0) AS share
FROM candy_counts WHERE state IS NOT NULL AND color IS NOT NULL AND candy_count IS NOT NULL
GROUP BY state, color QUALIFY candies = max(candies) OVER (PARTITION BY state)"""

STATE_COLOR_GRID = """
SELECT g.state, g.color, count(c.state) AS forms, coalesce(sum(candy_count), 0)::BIGINT AS candies
FROM (SELECT state, unnest((SELECT list(DISTINCT color) FROM candy_counts)) AS color
      FROM (SELECT DISTINCT state FROM candy_counts)) g
LEFT JOIN candy_counts c ON c.state = g.state AND c.color = g.color
WHERE g.state IS NOT NULL AND g.color IS NOT NULL GROUP BY 1, 2"""
