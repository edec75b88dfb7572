SELECT customer_id,
       ['Ada', 'Bram', 'Cleo', 'Dario', 'Elin', 'Femi', 'Greta', 'Hugo', 'Ines', 'Jonas', 'Kira', 'Lars', 'Mira', 'Nico', 'Olga', 'Pavel', 'Quinn', 'Rosa', 'Sami', 'Tove'][CAST(floor((CAST(('0x' || substr(md5('42:first_name:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) * 20) AS INTEGER) + 1] || ' ' ||
       ['Alder', 'Brook', 'Castell', 'Dunmore', 'Eastwood', 'Fairley', 'Garrow', 'Hollis', 'Ingram', 'Jessop', 'Kellet', 'Lowther', 'Marsh', 'Norcott', 'Oakes', 'Pryor', 'Quarry', 'Rowntree', 'Selby', 'Thorne'][CAST(floor((CAST(('0x' || substr(md5('42:last_name:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) * 20) AS INTEGER) + 1] AS customer_name,
       ['United States', 'United Kingdom', 'Germany', 'France', 'India', 'Australia', 'Canada', 'Netherlands'][CAST(floor((CAST(('0x' || substr(md5('42:country:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) * 8) AS INTEGER) + 1] AS country,
       CAST(DATE '2024-01-01' + CAST(floor((CAST(('0x' || substr(md5('42:signup:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) * 181) AS INTEGER) AS DATE) AS signup_date
FROM (SELECT DISTINCT customer_id FROM customers)
