WITH archives AS (
    SELECT DISTINCT seller_id, zip_code, city, state_name, CAST(try_strptime(load_stamp, '%-d_%-m_%Y') AS DATE) AS archived_on
    FROM shop_seller_archives),
dates AS (SELECT DISTINCT archived_on AS load_date FROM archives WHERE archived_on IS NOT NULL)
SELECT load_date, seller_id, zip_code, city, state_name, archived_on
FROM dates JOIN archives ON archived_on <= load_date
QUALIFY row_number() OVER (PARTITION BY load_date, seller_id ORDER BY archived_on DESC) = 1
