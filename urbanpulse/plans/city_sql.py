"""City jobs stated as plain SQL over the raw city tables (as_of 2024-06-01)."""

_AREA_L = ("upper(trim(neighbourhood_group_cleansed)) AS district, "
           "upper(trim(neighbourhood_cleansed)) AS neighbourhood")

_PRICE = ("CASE WHEN trim(regexp_replace(price, '[$,]', '', 'g')) <> '' THEN "
          "TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) END")

PREPARE_LISTINGS_SQL = f"""
SELECT id,
       CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
            THEN {{'type': 'Point', 'coordinates': [longitude, latitude]}} END AS location,
       {_AREA_L}, {_PRICE} AS price_value
FROM listings
"""

LISTINGS_BY_AREA_SQL = f"""
WITH a AS (SELECT {_AREA_L}, id FROM listings),
g AS (SELECT district, neighbourhood, count(*) AS listings, list_sort(list(id)) AS listing_ids
      FROM a GROUP BY district, neighbourhood)
SELECT district, neighbourhood, listings,
       CAST(sum(listings) OVER (PARTITION BY district) AS BIGINT) AS district_listings,
       listing_ids
FROM g
"""


def _mean(x: str) -> str:
    return (f"coalesce(avg(CASE WHEN NOT isnan(CAST({x} AS DOUBLE)) THEN CAST({x} AS DOUBLE) END),"
            " 0.0)")


LISTING_STATS_SQL = f"""
WITH a AS (SELECT {_AREA_L}, {_PRICE} AS price_value, number_of_reviews,
                  review_scores_rating, beds FROM listings)
SELECT district, neighbourhood, count(*) AS listings, {_mean('price_value')} AS avg_price,
       {_mean('number_of_reviews')} AS avg_reviews, {_mean('review_scores_rating')} AS avg_rating,
       {_mean('beds')} AS avg_beds
FROM a GROUP BY district, neighbourhood
"""

LISTINGS_ABOVE_PRICE_SQL = f"""
SELECT name, id, price_value FROM (SELECT name, id, {_PRICE} AS price_value FROM listings)
WHERE price_value > 100
"""

NEIGHBOURHOODS_LACKING_BEDROOMS_SQL = f"""
SELECT DISTINCT {_AREA_L} FROM listings
WHERE bedrooms IS NULL OR isnan(bedrooms) OR bedrooms = 0
"""

NEIGHBOURHOODS_LACKING_REVIEWS_SQL = f"""
SELECT DISTINCT {_AREA_L} FROM listings WHERE number_of_reviews IS NULL OR number_of_reviews = 0
"""

PENDING_PREMISES_SQL = """
SELECT DISTINCT id_local FROM licences WHERE id_tipo_situacion_licencia = '01'
"""

LICENCE_TOTALS_SQL = """
WITH t AS (
  SELECT id_tipo_licencia, count(*) AS licences, min(desc_tipo_licencia) AS description,
         list_sort(coalesce(list(id_local) FILTER (WHERE id_tipo_situacion_licencia = '01'), []))
           AS pending_premises
  FROM licences GROUP BY id_tipo_licencia)
SELECT *, CAST(row_number() OVER (ORDER BY licences DESC, id_tipo_licencia) AS INTEGER) AS rank
FROM t
"""

_DECISION = r"""
CASE WHEN regexp_matches(Fecha_Dec_Lic, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$')
     THEN TRY_CAST(printf('%s-%02d-%02d',
            regexp_extract(Fecha_Dec_Lic, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3),
            CAST(regexp_extract(Fecha_Dec_Lic, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INT),
            CAST(regexp_extract(Fecha_Dec_Lic, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INT))
          AS DATE) END
"""

RECENT_IDS_SQL = f"""
SELECT DISTINCT id_local FROM licences
WHERE id_tipo_situacion_licencia = '02' AND ({_DECISION}) >= DATE '2022-06-02'
"""

FLAG_RECENT_LICENCE_SQL = f"""
SELECT p.id_local, r.id_local IS NOT NULL AS recent
FROM premises p LEFT JOIN ({RECENT_IDS_SQL}) r ON p.id_local = r.id_local
"""

PREMISES_BY_AREA_SQL = f"""
WITH p AS (
  SELECT trim(desc_distrito_local) AS district, trim(desc_barrio_local) AS neighbourhood,
         id_local,
         id_local IN (SELECT id_local FROM terraces) AS t,
         id_local IN ({RECENT_IDS_SQL}) AS r
  FROM premises),
g AS (SELECT district, neighbourhood, count(*) AS premises, count_if(t) AS terraces,
             count_if(r) AS recent_premises, count_if(t AND r) AS recent_terraces,
             list_sort(list(id_local)) AS premises_ids
      FROM p GROUP BY district, neighbourhood)
SELECT district, neighbourhood, premises, terraces, recent_premises, recent_terraces,
       CAST(sum(premises) OVER (PARTITION BY district) AS BIGINT) AS district_premises,
       CAST(sum(terraces) OVER (PARTITION BY district) AS BIGINT) AS district_terraces,
       premises_ids
FROM g
"""

AREA_SUMMARY_SQL = f"""
WITH pa AS (SELECT upper(district) AS district, upper(neighbourhood) AS neighbourhood,
                   sum(premises) AS premises, sum(terraces) AS terraces,
                   sum(recent_premises) AS recent_premises, sum(recent_terraces) AS recent_terraces
            FROM ({PREMISES_BY_AREA_SQL}) GROUP BY 1, 2),
la AS (SELECT {_AREA_L}, count(*) AS listings FROM listings GROUP BY 1, 2),
m AS (SELECT coalesce(pa.district, la.district) AS district,
             coalesce(pa.neighbourhood, la.neighbourhood) AS neighbourhood,
             CAST(coalesce(premises, 0) AS BIGINT) AS premises,
             CAST(coalesce(terraces, 0) AS BIGINT) AS terraces,
             CAST(coalesce(recent_premises, 0) AS BIGINT) AS recent_premises,
             CAST(coalesce(recent_terraces, 0) AS BIGINT) AS recent_terraces,
             CAST(coalesce(listings, 0) AS BIGINT) AS listings
      FROM pa FULL OUTER JOIN la ON pa.district = la.district
                                AND pa.neighbourhood = la.neighbourhood)
SELECT *, CAST(sum(premises) OVER (PARTITION BY district) AS BIGINT) AS district_premises,
          CAST(sum(listings) OVER (PARTITION BY district) AS BIGINT) AS district_listings
FROM m
"""

RANK_NEIGHBOURHOODS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY listings DESC, recent_premises DESC,
                               district COLLATE "C", neighbourhood COLLATE "C") AS INTEGER)
         AS rank, district, neighbourhood, listings, recent_premises
FROM ({AREA_SUMMARY_SQL})
"""

UPDATE_OPENING_HOURS_SQL = """
SELECT id_local, id_barrio_local,
       CASE WHEN id_barrio_local = 203 AND id_local IN (SELECT id_local FROM terraces)
            THEN '03:00:00' ELSE hora_apertura1 END AS hora_apertura1,
       CASE WHEN id_barrio_local = 203 AND id_local IN (SELECT id_local FROM terraces)
            THEN '07:00:00' ELSE hora_cierre2 END AS hora_cierre2
FROM premises
"""

PREMISES_WITH_TERRACES_SQL = """
SELECT p.id_local, t.id_terraza, CAST(t.Superficie_ES AS DOUBLE) AS area,
       CAST(t.sillas_es AS INTEGER) AS capacity
FROM premises p LEFT JOIN terraces t ON p.id_local = t.id_local
WHERE p.id_barrio_local = 11
"""

MOST_REVIEWED_THRESHOLDS_SQL = f"""
SELECT {_AREA_L}, quantile_cont(CAST(number_of_reviews AS DOUBLE), 0.8) AS threshold
FROM listings WHERE number_of_reviews IS NOT NULL GROUP BY 1, 2
"""
