WITH {{normal_forms}}
SELECT name AS normal_form, count(DISTINCT url) AS spellings, min(url) AS first_spelling,
       max(url) AS last_spelling, bool_or(url = name) AS has_normal_form
FROM normal_forms GROUP BY name HAVING spellings > 1
