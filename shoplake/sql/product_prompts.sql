-- What a model is asked about each product with a name and a category.
SELECT product_id, 'Respond with ONLY a JSON object. No markdown, no code blocks.' || chr(10) ||
  'Format: {"cross_sell":"complementary product suggestion","upsell":"premium version or accessory suggestion"}' || chr(10) ||
  'Product:' || product_name || ' Category:' || category AS prompt
FROM ({dim_products}) WHERE product_name IS NOT NULL AND category IS NOT NULL
